"""DataFrame transformations. They take no paths; the jobs in ``fairlot.plans`` connect them to storage."""
