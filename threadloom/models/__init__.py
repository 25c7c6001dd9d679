"""Machine learning models: the community recommender and the sentiment classifier."""
