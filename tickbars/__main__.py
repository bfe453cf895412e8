from tickbars.cli import main

main()
