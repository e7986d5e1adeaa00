"""DataFrame operators: per-machine uptime, fleet statistics, audits, multivariate analysis."""
