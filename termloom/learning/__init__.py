"""Models trained on term weights. Each job saves its model to an output folder."""
