"""Sources: landed CSV exports, remote spreadsheet links, and the loaders into tables."""
