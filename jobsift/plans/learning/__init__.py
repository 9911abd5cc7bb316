"""Build a training set from the labels and train lightweight alternatives to the LLM."""
