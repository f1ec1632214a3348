"""Composite operators over DataFrames: rankings, graph hops, set similarity, text
vectors, nearest-neighbour search, statistics, model training and evaluation."""
