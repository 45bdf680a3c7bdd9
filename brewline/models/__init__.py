"""Models trained on served orders."""
