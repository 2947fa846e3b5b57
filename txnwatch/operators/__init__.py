"""DataFrame operators: scoring, ids, feeds, metrics, history, sampling, SMOTE and evaluation."""
