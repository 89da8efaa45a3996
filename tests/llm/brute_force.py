"""Brute-force reference implementations of the operators, intended for small inputs."""

import re
from itertools import combinations


def shingles(text, words=5):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + words])
        for start in range(max(len(tokens) - words + 1, bool(tokens)))
    }


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def text_duplicate_clusters(rows, threshold_pct):
    """Cluster by all-pairs Jaccard similarity and return (doc ID, shingle count, component ID, keep flag) rows."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(candidates, 2)
    )
    edges = [
        (i, j)
        for i, j, overlap, size_sum in pairs
        if 100 * overlap >= threshold_pct * (size_sum - overlap)
    ]
    components = connected_components({doc_id for doc_id, _ in shingle_sets}, edges)
    return [
        (doc_id, len(ngrams), components[doc_id], doc_id == components[doc_id])
        for doc_id, ngrams in shingle_sets
    ]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def checked_spans(text):
    """Return (kind, start, end) for each validated regex match of an email, IP address, card or phone number."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
