"""DataFrame-to-DataFrame operators: projections, filters, merge, marts,
reports, data checks and feed handling. None of them touches storage."""
