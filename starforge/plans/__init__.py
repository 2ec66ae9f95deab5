"""Table builds, entry points and reports of the retail star schema and the API feeds."""
