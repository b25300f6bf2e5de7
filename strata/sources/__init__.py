"""Reading and writing: landed bronze files, run snapshots, the run log and HTTP feeds."""
