"""Reports on models, features and message logs for any dataset that conforms to a layout."""
