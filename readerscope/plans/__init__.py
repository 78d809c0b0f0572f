"""Jobs composed from the operators, runnable against a tenant's table folder."""
