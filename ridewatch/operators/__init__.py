"""DataFrame operators: validation, airport and long-trip reports, lateness, disorder."""
