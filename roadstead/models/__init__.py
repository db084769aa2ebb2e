"""Models trained on the cluster using the port-hour archive and the incident log."""
