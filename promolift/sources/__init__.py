"""Data I/O: schema definitions, file loaders, versioned outputs and catalog registration."""
