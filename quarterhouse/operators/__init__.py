"""Generic, skew-tolerant DataFrame operators, independent of the series data model and file layout."""
