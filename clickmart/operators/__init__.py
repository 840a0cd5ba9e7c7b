"""DataFrame-to-DataFrame operators: staging, marts, checks, panels and audits."""
