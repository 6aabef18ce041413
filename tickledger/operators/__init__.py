"""DataFrame-to-DataFrame operators: parsing, views, flows, loads, research and tech graphs."""
