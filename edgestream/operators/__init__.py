"""Graph operators: DataFrame -> DataFrame functions over the common edge layout."""
