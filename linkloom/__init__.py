"""Link analysis on Spark: turn wiki dumps and crawls into link graphs and rank their pages."""

__version__ = "0.1.0"
