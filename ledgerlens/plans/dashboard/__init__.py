"""Dashboard measures, for any combination of groupings and filters."""
