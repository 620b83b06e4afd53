"""DataFrame transformations: staging, typing, reports, audits and analytics."""
