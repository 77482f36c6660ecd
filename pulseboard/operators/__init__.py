"""DataFrame-to-DataFrame models: staging, pillars, marts, checks and analyses."""
