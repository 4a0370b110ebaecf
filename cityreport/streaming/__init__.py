"""Report series maintained from tables read as streams."""
