"""Access points and ports: occupancy, customer assignments, connection dates and originating work orders."""
