"""lendflow: turn messy loan and payment feeds into analytical tables on Spark, keeping defects visible."""

__version__ = "0.1.0"
