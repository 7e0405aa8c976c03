"""DataFrame-to-DataFrame building blocks: cleaning, profiling, reshaping,
outliers, summaries, trends, features, models and scenarios."""
