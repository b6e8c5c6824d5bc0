"""Reports on leagues, teams and players."""
