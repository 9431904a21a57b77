"""Pipeline jobs that read tables, chain operators, write results and record an audit trail of their checks."""
