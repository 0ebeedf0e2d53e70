SELECT * EXCLUDE (versions) FROM ${current_stats}
