"""Generic DataFrame operators: data checks, audits, exact ranking, statistics,
splits and classification metrics.  They take column names as arguments and
know nothing about students or courses."""
