"""Business questions and supporting analyses of the factors associated with high ratings."""
