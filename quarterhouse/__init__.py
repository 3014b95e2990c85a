"""A medallion (bronze, silver, gold) warehouse for quarterly economic series and annual population counts."""

__version__ = "0.1.0"
