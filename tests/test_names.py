"""Check every module for undefined global names, including in code paths no other test covers."""

import builtins
import symtable
from pathlib import Path

import barcast


def globals_used(scope):
    referenced = {
        s.get_name() for s in scope.get_symbols() if s.is_global() and s.is_referenced()
    }
    return referenced.union(*map(globals_used, scope.get_children()))


def test_every_global_name_is_defined():
    for path in Path(barcast.__file__).parent.rglob("*.py"):
        module = symtable.symtable(path.read_text(), str(path), "exec")
        defined = {
            s.get_name()
            for s in module.get_symbols()
            if s.is_assigned() or s.is_imported()
        }
        assert globals_used(module) <= defined | set(dir(builtins)), path
