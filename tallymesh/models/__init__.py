"""Machine learning models. Each has a function to train and save it, and one to run inference."""
