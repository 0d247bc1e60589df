"""DataFrame operators: rollups, features, preprocessing, model, risk and reports."""
