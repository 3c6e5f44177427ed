"""DataFrame operators of the warehouse, each a plain function over DataFrames."""
