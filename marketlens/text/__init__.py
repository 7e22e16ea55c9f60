"""Text mining for review comments: tokenisation, TF-IDF, complaint topic modelling and classification."""
