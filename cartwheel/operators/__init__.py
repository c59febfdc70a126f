"""Table operators: DataFrame in, DataFrame out, with no I/O of their own."""
