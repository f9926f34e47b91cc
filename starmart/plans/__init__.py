"""Table builders and analytical questions, each a function over DataFrames."""
