"""Models trained on titles, links and visits."""
