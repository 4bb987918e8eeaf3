"""DataFrame-to-DataFrame operators of the RSVP workload."""
