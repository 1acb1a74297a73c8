"""DataFrame operators: daily series, training, scoring, evaluation and data-quality reports."""
