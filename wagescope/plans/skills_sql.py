"""DuckDB SQL for skill itemsets and association rules. Itemsets are counted per ``level``, which may be a constant."""

from wagescope.functions import cells_sql as sql
from wagescope.plans.features_sql import LABELLED_POSTINGS
from wagescope.schema import EXPERIENCE_LEVELS


def _rule_mining_ctes(postings: str, level_expr: str = "0") -> str:
    """Build the CTEs ``baskets``, ``sets`` (frequent itemsets) and ``rules`` (association rules)."""
    return f"""
    WITH RECURSIVE baskets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY level) AS total
        FROM (SELECT *, {level_expr} AS level, list_distinct({sql.items("required_skills")}) AS items FROM {postings})
        WHERE len(items) > 0
    ), held AS (
        SELECT level, total, items, []::VARCHAR[] AS members FROM baskets
        UNION ALL
        SELECT level, total, items, list_append(members, item)
        FROM (SELECT *, unnest(items) AS item FROM held) WHERE len(members) = 0 OR item > members[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY level, members, item) >= 3 * total
    ), sets AS MATERIALIZED (
        SELECT level, total, members, array_to_string(members, ', ') AS skills, count(*) AS n
        FROM held WHERE len(members) > 0 GROUP BY level, total, members
    ), rules AS (
        SELECT whole.level, x.members AS given, y.members AS implied, x.skills AS antecedents, y.skills AS consequents,
               whole.n / whole.total AS support, whole.n / x.n AS confidence,
               whole.n * whole.total / (x.n * y.n) AS lift
        FROM sets AS whole
        JOIN sets AS x ON x.level = whole.level AND whole.members @> x.members
        JOIN sets AS y ON y.level = whole.level AND y.members = [m FOR m IN whole.members IF m NOT IN x.members]
        WHERE 10 * whole.n * whole.total >= 11 * x.n * y.n
    )"""


_RULE_COLUMNS = "antecedents, consequents, support, confidence, lift"

BASKET_ANALYSIS = f"""{_rule_mining_ctes("postings")}
    SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents)::INT AS rank, {_RULE_COLUMNS}
    FROM rules QUALIFY rank <= 20"""

TOP_SKILL_SUPPORT = f"""{_rule_mining_ctes("postings")}
    SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INT AS rank, skill, count(*) AS basket_count,
           count(*) / total AS support
    FROM (SELECT total, unnest(items) AS skill FROM baskets) GROUP BY skill, total QUALIFY rank <= 15"""

FREQUENT_SKILL_SETS = f"""{_rule_mining_ctes("postings")}
    SELECT skills, len(members)::INT AS set_size, n AS basket_count, n / total AS support FROM sets"""

SKILL_RULES = f"{_rule_mining_ctes('postings')} SELECT {_RULE_COLUMNS} FROM rules"

SKILL_RULES_BY_EXPERIENCE = f"""{_rule_mining_ctes("postings", "experience_level")}
    SELECT level AS experience_level, {_RULE_COLUMNS} FROM rules WHERE level IN ({sql.quoted(EXPERIENCE_LEVELS)})"""

SKILL_RECOMMENDATIONS = f"""{_rule_mining_ctes("postings")},
    fitting AS (
        SELECT row_ord, implied[1] AS skill, confidence, lift
        FROM baskets JOIN rules ON len(implied) = 1 AND items @> given AND implied[1] NOT IN items
        QUALIFY row_number() OVER (PARTITION BY row_ord, skill ORDER BY lift DESC, confidence DESC) = 1
    )
    SELECT row_ord, row_number() OVER (PARTITION BY row_ord ORDER BY lift DESC, confidence DESC, skill)::INT AS rank,
           skill, confidence, lift
    FROM fitting QUALIFY rank <= 3"""

HIGH_SALARY_SKILLS = f"""{_rule_mining_ctes(LABELLED_POSTINGS)}
    SELECT skills, count(*) AS basket_count, sum(high_salary)::BIGINT AS high_count, avg(high_salary) AS confidence,
           avg(high_salary) / (SELECT nullif(avg(high_salary), 0) FROM baskets) AS lift, avg(salary_usd) AS mean_salary
    FROM baskets JOIN sets ON items @> members GROUP BY skills"""
