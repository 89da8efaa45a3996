"""Clustering: k-means, Ward hierarchical clustering, density-based clustering, silhouette scores and PCA."""
