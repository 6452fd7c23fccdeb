"""Weakly supervised toxicity detection: a label model combines lexicon and pattern votes to train a classifier."""
