"""Scorers and the rule that maps a raw label and score to a sentiment and confidence."""
