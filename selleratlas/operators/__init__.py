"""DataFrame -> DataFrame operators, grouped by stage of the seller pipeline."""
