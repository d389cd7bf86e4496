"""Column-level helpers: pure ``Column -> Column`` builders that stay inside codegen."""
