"""Models trained on recall data: text classifiers, themes and an additive disclosure lag model."""
