"""DataFrame-to-DataFrame operators: conforming feeds, marts, reports, analytics and controls."""
