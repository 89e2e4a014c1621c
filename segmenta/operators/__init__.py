"""DataFrame operators: clustering, evaluation, reports, agreement, scaling and audits."""
