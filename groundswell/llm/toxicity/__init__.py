"""Toxicity scoring with weak supervision (Ratner et al. 2016).

Lexicons and regex patterns act as noisy labelling functions (voters) on every document. A
generative label model estimates their accuracies and correlations from their agreement. Its
posterior labels train a linear classifier, which also generalises to words that no voter covers.
"""

from groundswell.llm.toxicity.training import ToxicityModel, train_toxicity_model
from groundswell.llm.toxicity.voters import STOCK_VOTERS, Voters

__all__ = ["STOCK_VOTERS", "ToxicityModel", "Voters", "train_toxicity_model"]
