SELECT * FROM ${current_stats}
