"""Models trained on human labels and on the posts themselves."""
