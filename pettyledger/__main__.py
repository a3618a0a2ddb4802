from pettyledger.cli import main

main()
