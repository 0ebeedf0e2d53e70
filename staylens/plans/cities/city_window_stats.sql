SELECT * FROM ${recomputed_stats}
