"""DataFrame-to-DataFrame jobs. Each function takes DataFrames and keyword
parameters and returns a lazy DataFrame; nothing is collected."""
