"""Graph jobs over the relationships between teams, squads and players."""
