"""Statistical and machine learning models built on the feature table and its sources."""
