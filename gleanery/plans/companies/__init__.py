"""Company directory pipelines: facet listings, detail pages and entity resolution."""
