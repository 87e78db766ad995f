"""DataFrame operators and the models that they fit."""
