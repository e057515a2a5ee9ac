"""Pipeline stages that publish multiple outputs together, and the build that orchestrates all stages."""
