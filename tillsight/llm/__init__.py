"""Jobs that turn collected documents and conversations into training data."""
