"""Machine learning models for sentiment, song styles and member ages."""
