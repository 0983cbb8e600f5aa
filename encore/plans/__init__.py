"""Table builders and jobs: staging loads, the play fact variants, the
dimensions, warehouse refreshes and the analytic reports built on them."""
