"""Score documents by their likelihood under language models trained on the corpus."""
