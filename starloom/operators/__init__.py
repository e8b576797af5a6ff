"""DataFrame-to-DataFrame operators. They write only temporary data.

Cleaned views     catalog, votes, merging, quality
Reports           popularity, movie_reports, genres, activity, trends, as_of
Factor models     splitting, als, least_squares, factors
Model evaluation  evaluation, segments, list_quality
Recommendation    recommend, presentation, shortlist, neighbors, reranking, cold_start
Similarity        similarity, overlap, rules, clusters, graph, components
Building blocks   skew, ordering, matrix, tiles, matching, cooccurrence

Operators that need a data size for planning, for example to decide whether to broadcast a table,
run Spark jobs eagerly when called. The returned DataFrame is still lazy.
"""
