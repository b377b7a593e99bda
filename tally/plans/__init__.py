"""The jobs as functions of input DataFrames: word and bigram counts, hashtag
counts, rankings and sentiment, record jobs, and the learned and statistical post
jobs."""
